import datetime as dt

import pytest

from creditlake import queries
from creditlake.ml import splits


def test_windows():
    w = splits.modelling_windows(dt.date(2024, 9, 1))
    assert w == {
        "train_test_start": dt.date(2023, 7, 1), "train_test_end": dt.date(2024, 6, 30),
        "oot_start": dt.date(2024, 7, 1), "oot_end": dt.date(2024, 8, 31),
    }
