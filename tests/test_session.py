"""Where jobs write, and the settings sessions are built with."""

from __future__ import annotations

from listing_analytics import session


def test_output_dir_follows_the_setting(spark):
    base = spark.conf.get(session.OUTPUT_DIR_CONF)
    assert session.output_dir(spark, "a", "b") == f"{base.rstrip('/')}/a/b"


def test_dataset_tag_is_stable_and_distinct():
    a = session.dataset_tag("/data/sf0.1")
    assert a == session.dataset_tag("/data/sf0.1/")
    assert a.startswith("sf0.1-") and a != session.dataset_tag("/other/sf0.1")


def test_checkpoint_dir_is_usable(spark):
    folder = session.ensure_checkpoint_dir(spark)
    assert folder
    df = spark.range(10).checkpoint(eager=True)
    assert df.count() == 10


def test_recommended_settings_are_applied(spark):
    built = session.build_session()
    for key in ("spark.sql.adaptive.enabled", "spark.sql.session.timeZone"):
        assert built.conf.get(key) == session.RECOMMENDED_CONF[key]
