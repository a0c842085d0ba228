"""Where the tests find their tables."""

import os


def data_root(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables; the parent folder comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
