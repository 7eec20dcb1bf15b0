"""Point-of-sale analytics on Spark: filter model, report operators, loads and live figures.

Start with ``tillsight.catalog`` (one job per report) or build a ``plans.scope.Scope`` from
``sources.tables.PosTables`` and a ``filters.Filters`` value and call the operators directly.
"""
