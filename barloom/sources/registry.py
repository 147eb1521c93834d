"""Model registry for a store, keyed by name and version. Versions are immutable; load an earlier one to roll back."""

from __future__ import annotations

import json
from urllib.parse import quote
from barloom.sources.files import SharedPath
from barloom.sources.store import Store

_KINDS = {model_class.kind: model_class for model_class in ()}
