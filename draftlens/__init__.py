"""Spark jobs that test whether published grades of draft classes predict what the classes produce.

The package is a set of plain DataFrame functions:

* ``sources``: typed scans of the exported tables and extraction of HTML tables from stored pages.
* ``functions``: Column expressions (letter scale, colour brightness, text repair, normal quantiles).
* ``operators``: reusable table operations (null-safe joins, grouped and table-wide ranks, reshaping,
  kernel densities, normalizing transforms, least squares).
* ``plans``: the study itself, composed from the operators, plus one runner per published table.
* ``streaming``: incremental versions of the page, season and consensus jobs.
"""

__version__ = "0.1.0"
