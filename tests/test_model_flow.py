import tempfile

from creditlake import queries
from creditlake.ml import training


def test_version_names():
    assert training.version_name("credit_model_2024_09_01.pkl") == "credit_model_2024_09_01"
    assert training.version_name("credit_model_2024_09_01") == "credit_model_2024_09_01"
