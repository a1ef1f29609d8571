"""The eleven standard flight queries, the report that runs them all, and ad hoc SQL."""
