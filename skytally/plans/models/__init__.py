"""Models for delay attribution, flight predictions and airport clustering."""
