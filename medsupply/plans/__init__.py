"""End-to-end plans: the warehouse stages and one function per query."""
