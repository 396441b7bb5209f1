"""The pseudonyms' key is secret unless one is set, and stays the same between runs."""

from __future__ import annotations

from contrail.llm import jobs


def test_key_is_random_and_kept(spark):
    key = jobs.pseudonym_key(spark)
    assert len(key) == 64 and jobs.pseudonym_key(spark) == key
    spark.conf.set(jobs.KEY_SETTING, "own")  # made up
    try:
        assert jobs.pseudonym_key(spark) == "own"
    finally:
        spark.conf.unset(jobs.KEY_SETTING)
