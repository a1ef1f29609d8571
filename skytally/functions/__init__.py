"""Column expressions for flight data. All use Spark built-ins and tolerate invalid values."""
