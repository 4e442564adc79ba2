from contextlib import contextmanager

from lumavec import limits

LOW_THRESHOLD_CONF = {
    limits.BROADCAST_BYTES.setting: 0,
    limits.TILE_BYTES.setting: 40 * 512 * 8,
    limits.HOT_KEY_ROWS.setting: 3,
    limits.REPEATED_QUERY_ROWS.setting: 2,
    limits.COMPACTION_BYTES.setting: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
}


@contextmanager
def applied(spark, settings):
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
