"""Composition of the operators into the warehouse's tables and jobs.

:class:`~mercato.plans.warehouse.Warehouse` builds every model lazily from one
folder of raw tables; the modules beside it expose one function per job,
each taking ``(spark, data_dir)`` and returning a DataFrame.
"""
