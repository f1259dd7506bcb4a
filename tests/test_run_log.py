"""Run log and watermark resolution: logged start times win, then loaded rows, then a full build."""

import datetime as dt
import tempfile

from carefold.plans.maintenance import EARLIEST_WATERMARK, RUN_LOG_SCHEMA, log_run, resolve_watermark


def test_watermark_order_of_sources(spark):
    log_dir = tempfile.mkdtemp(prefix="runlog-") + "/log"
    loaded = spark.createDataFrame([(dt.datetime(2016, 1, 5),), (dt.datetime(2016, 3, 1),)], "date_created timestamp_ntz")
    # Nothing logged yet: the newest loaded row, and with nothing loaded a full build.
    assert resolve_watermark(spark, "flat_obs", log_dir, loaded) == dt.datetime(2016, 3, 1)
    assert resolve_watermark(spark, "flat_obs", log_dir) == EARLIEST_WATERMARK
    runs = [("flat_obs", "/x", 10, dt.datetime(2016, 4, 1, 2, 0), 1.5),
            ("flat_obs", "/y", 12, dt.datetime(2016, 4, 2, 2, 0), 1.7),
            ("flat_vitals", "/z", 3, dt.datetime(2016, 5, 1), 0.2)]
    log_run(spark, log_dir, spark.createDataFrame(runs[:2], RUN_LOG_SCHEMA))
    log_run(spark, log_dir, spark.createDataFrame(runs[2:], RUN_LOG_SCHEMA))
    assert resolve_watermark(spark, "flat_obs", log_dir, loaded) == dt.datetime(2016, 4, 2, 2, 0)
    assert resolve_watermark(spark, "flat_vitals", log_dir) == dt.datetime(2016, 5, 1)
    assert resolve_watermark(spark, "defaulters", log_dir, loaded) == dt.datetime(2016, 3, 1)


def test_packed_refresh_equals_full_pack(spark):
    import os

    from carefold.plans import summary
    src_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    refreshed = summary.flat_obs_refresh(spark, src_dir, dt.datetime(2012, 6, 30))
    full = summary.pack_visits(summary.Sources.read(spark, src_dir))
    assert refreshed.count() == full.count()
    assert refreshed.exceptAll(full).count() == 0
    assert full.exceptAll(refreshed).count() == 0
