"""chairside: back-office analytics for an appointment-based dental practice, as Spark jobs.

The library reads the practice's raw tables (patients, instalment plans, payments, visits,
tooth chart, prescriptions, settings, staff and activity log) and computes reports, ledgers,
arrears, exports and batch or streaming changes with the DataFrame API.

Layout:
  sources/    declared schemas, loading, ingest, snapshots and exports
  functions/  column expressions: dates, labels, number and text formatting, JSON drugs
  operators/  reusable DataFrame operators: scopes, numbering, gap ids, arrears, upserts
  plans/      the jobs themselves, one function per report or change-set
  streaming/  Structured Streaming forms of the posting, tooth-chart and audit jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
