"""Profiling, repair and cleaning of dirty CSV exports on Spark.

Raw export lines are repaired, numbered, profiled and cleaned with
DataFrame jobs made of built-in expressions; see ``civiclean.plans`` for
the ready-made housing-violation and shooting-incident jobs.
"""
