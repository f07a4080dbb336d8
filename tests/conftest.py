import os
import sys
import tempfile
import time

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str = "0.01") -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    from stemline.session import local_session

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session("local[4]", shuffle_partitions=8, checkpoint_dir=work)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return tables_dir("0.01")
