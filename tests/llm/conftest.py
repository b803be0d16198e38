import pytest

from blocklag.operators import keyed


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with the default broadcast threshold, then with lookup broadcasts disabled to force salted joins."""
    if request.param == "salted":
        monkeypatch.setattr(keyed, "BROADCAST_KEYS", -1)
