"""Check in every corpus operator test that serialized tasks do not require clickspark on executors."""

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer


class PackageBlockingUnpickler(pickle.Unpickler):
    """An unpickler that simulates an executor without this package installed."""

    def find_class(self, module, name):
        assert not module.startswith("clickspark"), f"a task needs {module}.{name}"
        # Broadcasts can only be loaded on executors, and restoring class state here would overwrite the original.
        should_stub = module.endswith("broadcast") or name == "_class_setstate"
        return (lambda *_: None) if should_stub else super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_carry_their_own_code(monkeypatch):
    original_dumps = CloudPickleSerializer.dumps

    def dumps_and_validate(serializer, task):
        pickled = original_dumps(serializer, task)
        PackageBlockingUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_and_validate)
