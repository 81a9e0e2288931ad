"""Expression builders shared by the operators. All expressions run entirely in the JVM.

The builders take and return Spark SQL strings for ``selectExpr``, ``where`` and ``expr``. Many are
applied to every column of a wide table, and a SQL string needs one Py4J call where the equivalent
tree of ``Column`` objects needs hundreds.
"""
