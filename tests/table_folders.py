"""Where the input tables of the tests are."""

import os


def data_dir(scale: str) -> str:
    """A folder of input tables under ``TEST_DATA_DIR`` (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
