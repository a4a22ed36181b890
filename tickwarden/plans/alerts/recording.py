"""Persist rule findings as alerts and publish each alert once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators.joins import null_safe_join
from tickwarden.sinks.layout import by_month
from tickwarden.sinks.merge import upsert
from tickwarden.sinks.outbox import publish
from tickwarden.sinks.table import Batch, Table
from tickwarden.workspace import materialize

RUNS = "run"


class AlertRecorder:
    """Upserts alerts into `target/alerts` and publishes new ones to `target/outbox`.

    `keys` must include `window_start`. Each alert records the run that first detected it, and the outbox
    holds one batch per run. If a run fails between the upsert and the publish, the next run publishes its alerts.
    """

    def __init__(self, spark: SparkSession, target: str, keys: Sequence[str]):
        self._table = Table(spark, f"{target}/alerts", by_month("window_start", *keys))
        self._outbox = f"{target}/outbox"
        self._keys = keys

    @property
    def has_run(self) -> bool:
        return self._table.exists

    def alerts(self) -> DataFrame:
        """Return the active (not withdrawn) alerts."""
        return (
            self._table.read()
            .filter("NOT is_withdrawn")
            .drop("first_run", "is_withdrawn")
        )

    def record(self, alerts: DataFrame, scope: Column | None = None) -> None:
        """Insert new alerts and update the metrics of existing ones.

        `scope` is a predicate selecting the stored alerts that this run re-evaluated. Any of those missing from
        `alerts` are marked as withdrawn. A withdrawn alert that reappears is reactivated but not republished.
        """
        last_run = self._table.last_batch(RUNS)
        updates = alerts.withColumn("is_withdrawn", F.lit(False))
        if last_run:
            self._announce(last_run)
        if last_run and scope is not None:
            updates = materialize(updates)
            stale = null_safe_join(
                self.alerts().filter(scope),
                updates.select(*self._keys),
                self._keys,
                "left_anti",
            )
            updates = updates.unionByName(stale.withColumn("is_withdrawn", F.lit(True)))
        run = Batch(RUNS, last_run.number + 1 if last_run else 1)
        upsert(
            self._table,
            updates.withColumn("first_run", F.lit(run.number)),
            self._keys,
            self._newest_figures,
            run,
        )
        self._announce(run)

    def _newest_figures(self, versions: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*versions.drop("first_run").columns), "first_run")
        merged = versions.groupBy(*self._keys).agg(
            latest.alias("alert"), F.min("first_run").alias("first_run")
        )
        return merged.select("alert.*", "first_run")

    def _announce(self, run: Batch) -> None:
        new_alerts = self._table.added_by(run).filter(F.col("first_run") == run.number)
        publish(new_alerts.drop("first_run", "is_withdrawn"), self._outbox, run.label)


def record_alerts(
    alerts: DataFrame, keys: Sequence[str], target: str, rule_names: Sequence[str] = ()
) -> DataFrame:
    """Record a scheduled run's full results for `rule_names` (all rules if empty) and return the active alerts."""
    recorder = AlertRecorder(alerts.sparkSession, target, keys)
    recorder.record(
        alerts, F.col("rule_name").isin(*rule_names) if rule_names else F.lit(True)
    )
    return recorder.alerts()
