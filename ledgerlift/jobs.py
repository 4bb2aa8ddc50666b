"""Registry of all jobs that run on a source directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlift import audits, customers, maintenance, models, plans, reports, streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, maintenance, audits, customers, reports, streaming, models)
    for name in package.__all__
}
