"""cellsheaf: single-cell study ingest and analysis as Spark DataFrame jobs.

The library takes a whole corpus of single-cell RNA-seq studies (sample
sheets, study descriptions, reads, stored count matrices, a listing of stage
outputs and small registries) and turns them into validated run tables,
change classes, gene-by-cell matrices, cell metadata, tertiary analysis
results and progress reports.  Every job is a composition of
``DataFrame -> DataFrame`` functions keyed by study, so one job covers every
study at once and Spark decides how to partition the work.
"""

__version__ = "0.1.0"
