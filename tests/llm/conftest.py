import pytest

from casemart.operators.bounded import broadcast_if_small
from casemart.session import session_settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with broadcast joins, then with shuffle joins as if the lookup tables were too large to broadcast."""
    settings = {}
    if request.param == "shuffled":
        monkeypatch.setattr(broadcast_if_small, "__defaults__", (-1,))
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with session_settings(spark, settings):
        yield
