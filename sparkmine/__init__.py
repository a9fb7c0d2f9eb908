"""Distance-based outliers, k-center clustering and frequent items on Spark.

The library is organised by what each layer does:

* ``sparkmine.functions`` -- column expressions (distances, grid cells, payload
  validation, seeded uniform draws) that stay inside Spark's code generation.
* ``sparkmine.sources`` -- readers that turn raw tables into clean inputs:
  usable points, vectors, stream occurrences and landed text lines.
* ``sparkmine.operators`` -- DataFrame-in, DataFrame-out building blocks:
  grid neighbourhoods, exact neighbour counts, farthest-first traversal,
  frequent-item structures and per-group selection.
* ``sparkmine.plans`` -- ready-made jobs over a folder of tables, one function
  per report, each taking ``(spark, tables_dir)``.
* ``sparkmine.streaming`` -- Structured Streaming ingestion and stateful
  frequent-item jobs that resume from checkpoints.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value when they go to Python workers.

    Grouped-map and stateful operators send library functions to executors;
    pickling them by value means executors need not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
