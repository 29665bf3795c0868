"""Contact-list cleansing, splitting and auditing on Spark.

Raw contact records (from delivered CSV files or an already loaded raw table)
are cleaned column by column with native Spark expressions, numbered densely,
split into contact, address and phone tables and rendered into two text
reports: a cleaned export and a data-integrity report.  Everything is a
``Column -> Column`` or ``DataFrame -> DataFrame`` function so Catalyst sees
one plan per job.
"""

__all__ = ["schemas"]
