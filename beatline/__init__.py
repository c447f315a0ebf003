"""beatline: incident, census and facility analytics as composable Spark jobs.

The package turns raw exports of police incident reports, census block
polygons, ZIP incomes and station locations into analysis tables.  Every job
is a function that builds a lazy DataFrame plan; Spark's optimizer picks the
physical strategy.  Geometry (dissolving polygons, strict point-in-region
tests, great-circle distances) is expressed with stock DataFrame operators,
so no spatial extension is needed.

Layout:
    sources/    readers and typing of the raw tables
    functions/  column expressions (parsing, bands, distances)
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      the analysis jobs themselves
    streaming/  incremental jobs over arriving export files
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
