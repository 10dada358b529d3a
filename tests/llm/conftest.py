from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_dir(study_dir) -> str:
    return str(Path(study_dir).with_name("sf0.1"))
