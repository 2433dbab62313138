"""bodyledger: a cohort body-composition, nutrition and training warehouse on Spark.

Every job is a plain function from DataFrames to DataFrames. Raw exports are
typed into bronze tables, a quality-checked daily fact table is built per
subject, and the analyses (energy reconciliation, lean-mass decomposition,
regional growth against training volume, protein adherence, recovery against
load) are ordinary lazy DataFrames over the whole cohort.
"""

from bodyledger.settings import Settings

__all__ = ["Settings"]
