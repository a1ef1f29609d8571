"""Per-aircraft jobs: utilization, turnaround times and delay propagation.

A placeholder tail number is treated like any other aircraft and can be a heavily skewed key,
so no job here requires all flights of a tail number to be in one partition.
"""
