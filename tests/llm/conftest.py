import pytest
from hypothesis import HealthCheck, settings

from firmline.llm.frames import BROADCAST_SETTING

# Disable Hypothesis timing checks: Spark runs on the same machine, so per-example timings are unreliable.
settings.register_profile(
    "untimed",
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
    derandomize=True,
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the path to the sample corpus directory."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame(list(rows), "doc_id long, text string")


@pytest.fixture
def without_broadcasts(configured, large_scale):
    with configured(large_scale | {BROADCAST_SETTING: "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test twice: with broadcast joins, and with the shuffle joins used for large lookup tables."""
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")
