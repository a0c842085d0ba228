import pytest

from compare import assert_same
from lakeforge.plans import landing_sql


def test_stream_to_topic_matches_sql(spark, duck, root):
    from lakeforge.streaming import topic
    assert_same(topic.stream_to_topic_job(spark, root), duck, landing_sql.STREAM_TO_TOPIC_SQL)
