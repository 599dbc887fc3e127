"""Report entry points that take a SparkSession and a table directory and return a DataFrame.

Each delegates to a DataFrame transformation, defined in the same module or in ``operators``, that
can be reused on other inputs.
"""
