"""Graph analysis of the airport network formed by operated flights.

Flights are aggregated into edges in one pass. The graph algorithms then scale with the number
of airports and routes, not with the number of flights.
"""
