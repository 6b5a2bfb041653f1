"""orderlake: a Spark-native medallion pipeline for order analytics.

Raw order and customer documents are landed as bronze tables, flattened and
cleaned into silver tables, and reduced to gold KPI tables and reports. Every
job is a function over DataFrames that Spark plans and distributes; only the
source readers, the table store and the streaming jobs perform I/O.

Packages:
  sources    declared document schemas, readers, JSON export parsing, table store
  functions  reusable Column expressions (strict dates, ratios, names, oids)
  operators  generic DataFrame operators (explode, newest-per-key, top-n, layout,
             frequent itemsets, connected components)
  plans      the jobs themselves: silver, gold, reports, quality, change analytics,
             export merges, models and the full refresh
  streaming  Structured Streaming jobs over the change feed and export files
"""

__version__ = "0.1.0"
