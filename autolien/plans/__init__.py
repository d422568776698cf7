"""Reports, audits and analytics of the registration and financing data.

Each module holds ``DataFrame -> DataFrame`` transforms; ``autolien.plans.jobs``
binds them to a data folder as functions of ``(spark, root)``.
"""
