"""Job state lives under the session's shared checkpoint folder; each run gets its own folder."""

from postflux.session import configure, new_run_dir, shared_dir


def test_shared_dir_is_the_sessions_checkpoint_dir(spark):
    expected = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == expected.rstrip("/")


def test_every_run_gets_a_fresh_folder(spark):
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(shared_dir(spark) + "/postflux/job/")


def test_configure_keeps_the_last_repeated_key(spark):
    configure(spark)
    # Made-up message for the test.
    row = spark.sql("""SELECT variant_get(parse_json('{"text":"a","text":"b"}'), '$.text', 'string') AS t""").first()
    assert row.t == "b"
