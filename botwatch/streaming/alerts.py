"""Early alerts that notify site operators as soon as suspect traffic is detectable."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botwatch.functions.epoch import MINUTE
from botwatch.functions.metrics import is_click, is_view
from botwatch.operators.timeliness import first_evaluation_time, evaluate_every_minute
from botwatch.operators.windows import assign_windows
from botwatch.rules import EVENT_TIME_RULE, Rule
from botwatch.storage.folders import scratch_tables
from botwatch.storage.tables import AppendTable, UpsertTable
from botwatch.streaming.hold_back import DelayedEmitBuffer
from botwatch.streaming.job import FINAL_BATCH, StreamJob

_ALERT_SCHEMA = "ip string, utime_start bigint, alert_time bigint, alert_cnt bigint"
_WINDOW_KEY = ["ip", "utime_start"]

# A histogram stores only non-empty bins, and is exact as long as each distinct value has a bin.
_NUM_BINS = 2**31 - 1
_OTHER, _CLICK, _VIEW = range(3)


@dataclass(kw_only=True)
class EarlyAlertJob(StreamJob):
    """Appends an alert for the first whole minute of arrival time at which a window is suspect.

    Every minute is evaluated, even if a batch spans several. An alert is buffered until its minute
    ends so that it does not depend on batch boundaries, then written once and never retracted.
    Window state holds request counts by minute and type, and distinct categories by minute.
    """

    rule: Rule = EVENT_TIME_RULE

    @cached_property
    def alerts(self) -> AppendTable:
        """The table of emitted alerts."""
        return AppendTable(self.spark, f"{self.output}/alerts", _ALERT_SCHEMA)

    @cached_property
    def _standings(self) -> UpsertTable:
        schema = f"{_ALERT_SCHEMA}, final_cnt bigint, upheld boolean"
        return UpsertTable(self.spark, f"{self.output}/standings", schema, _WINDOW_KEY)

    @cached_property
    def _pending(self) -> DelayedEmitBuffer:
        path = f"{self.checkpoint}/pending-alerts"
        return DelayedEmitBuffer(
            self.spark, path, _ALERT_SCHEMA, _WINDOW_KEY, "alert_time"
        )

    def in_hindsight(self) -> DataFrame:
        """Return each alert with its window's latest count and whether it is still suspect."""
        alerts = self.alerts.read()
        statuses = self._standings.read()
        joined = alerts.join(statuses, _window_join_condition(alerts, statuses))
        return joined.select(alerts["*"], "final_cnt", "upheld")

    def writers(self) -> dict[str, DataStreamWriter]:
        type_code = F.when(is_click(), _CLICK).when(is_view(), _VIEW).otherwise(_OTHER)
        requests = self.stream.withColumns(
            {
                "minute": first_evaluation_time(),
                "bin": first_evaluation_time() + type_code,
            }
        )
        requests = assign_windows(requests, self.rule.windows)
        windows = requests.groupBy(_WINDOW_KEY).agg(
            F.count("*").alias("cnt"),
            F.max("minute").alias("last_minute"),
            F.histogram_numeric("bin", F.lit(_NUM_BINS)).alias("bins"),
            F.collect_set(F.struct("minute", "category_id")).alias("sightings"),
        )
        is_high_rate = self.rule.rate_sign()
        masked_columns = {
            name: F.when(is_high_rate, F.col(name)) for name in ("bins", "sightings")
        }
        writer = windows.withColumns(masked_columns).writeStream.outputMode("update")
        return {"alerts": writer.foreachBatch(self._handle)}

    def flush(self) -> None:
        self.alerts.append(self._pending.held(), FINAL_BATCH)

    def _handle(self, updated_windows: DataFrame, batch_id: int) -> None:
        # Materialize instead of caching: union branches miss the cache and recompute the batch.
        with scratch_tables(updated_windows.sparkSession, "alerts") as materialize:
            updated_windows = materialize(updated_windows)
            current_minute = updated_windows.agg(F.max("last_minute") - MINUTE).first()[
                0
            ]
            if current_minute is None:
                return
            evaluated = evaluate_every_minute(
                _windows_to_increments(updated_windows), self.rule
            )
            statuses = self._standings.upsert(evaluated, batch_id)
        alerts = self.alerts.read()
        new_alerts = statuses.join(
            alerts, _window_join_condition(statuses, alerts), "anti"
        )
        self.alerts.append(
            self._pending.advance(new_alerts, current_minute, batch_id), batch_id
        )


def _windows_to_increments(windows: DataFrame) -> DataFrame:
    type_code = F.pmod("x", MINUTE)
    request_count = F.col("y").cast("long")
    counts = windows.select(*_WINDOW_KEY, F.inline("bins")).select(
        *_WINDOW_KEY,
        (F.col("x") - type_code).alias("minute"),
        request_count.alias("cnt"),
        F.when(type_code == _CLICK, request_count).alias("clicks"),
        F.when(type_code == _VIEW, request_count).alias("views"),
    )
    categories = windows.select(*_WINDOW_KEY, F.inline("sightings"))
    return counts.unionByName(categories, allowMissingColumns=True)


def _window_join_condition(left: DataFrame, right: DataFrame) -> list[Column]:
    return [left[name].eqNullSafe(right[name]) for name in _WINDOW_KEY]
