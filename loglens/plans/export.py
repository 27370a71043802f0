"""A copy of the access log that can be given to others."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens import config
from loglens.functions.pseudonym import pseudonym
from loglens.functions.timeparts import utc_hour
from loglens.operators.endpoint_stats import endpoint_template
from loglens.operators.geo import add_country
from loglens.plans import inputs
from loglens.sources.tables import reread


def pseudonymised_export(spark: SparkSession, tables_dir: str, secret: bytes | None = None, output: str | None = None) -> DataFrame:
    """Valid requests with pseudonyms instead of client addresses, and without free text.

    Exports made with the same ``secret`` can be joined on ``client``. Without
    one, a new secret is drawn and forgotten. It is never written to the
    export, but Spark's own event log may hold what is derived from it.
    """
    parsed = inputs.parsed(spark, tables_dir, timed=True).where("is_valid")
    placed = add_country(parsed, *inputs.geo_lookup(spark, tables_dir))
    return reread(placed.select(
        "partition", "offset", pseudonym(F.col("ip"), secret or secrets.token_bytes(32)).alias("client"), "country",
        utc_hour(F.col("line_time")).alias("hour"), endpoint_template(F.col("api")).alias("template"), "status", "size", "duration"),
        output or config.run_folder(spark, "export"))
