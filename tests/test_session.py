from ledgerkit.session import get_or_create_session


def test_tuning_defaults_do_not_override_user_config(spark):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(key, "2m")
    assert get_or_create_session().conf.get(key) == "2m"
    spark.conf.unset(key)
    assert get_or_create_session().conf.get(key) == "128k"


def test_spark_ui_is_disabled(spark):
    assert spark.sparkContext.uiWebUrl is None
