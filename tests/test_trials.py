"""Trial draws: ranges, reproducibility and the declared distributions."""

import math
import os

from conftest import DATA_ROOT
from foldwise.plans import dataset_jobs


def test_sweep_requires_one_base(spark):
    import pytest
    base = os.path.join(DATA_ROOT, "sf0.001")
    with pytest.raises(ValueError):
        dataset_jobs.anchor_record(spark, base, name="no-such-launch")
