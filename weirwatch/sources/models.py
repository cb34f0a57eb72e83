"""Versioned storage for forest models."""

from __future__ import annotations

from dataclasses import asdict

from weirwatch.operators.features import TrainingProfile
from weirwatch.operators.forest import Forest, TreeEnsemble
from weirwatch.sources.folders import Folder, NumberedEntries


class ForestStore:
    """A file-based model registry. Versions start at 1, and the latest is served.

    Each version holds the trees and the feature scaling, and is visible only once both are written.
    """

    def __init__(self, folder: Folder):
        self._versions = NumberedEntries(folder, "version", first=1)
        self._loaded: tuple[int, Forest] | None = None

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self._versions.numbers()

    def save(self, forest: Forest, version: int | None = None) -> int:
        """Save the model as ``version`` (by default the next one) and return the version number."""

        def write_model(staging: Folder) -> None:
            forest.model.save((staging / "trees").path)
            (staging / "profile.json").write_json(asdict(forest.profile))

        return self._versions.add(write_model, version)

    def load(self, version: int) -> Forest:
        """Load a model version. The most recently loaded version is cached in memory."""
        if not self._loaded or self._loaded[0] != version:
            version_dir = self._versions[version]
            model = TreeEnsemble.load((version_dir / "trees").path)
            profile = TrainingProfile(**(version_dir / "profile.json").read_json())
            self._loaded = version, Forest(model, profile)
        return self._loaded[1]

    def newest_version(self) -> int | None:
        """Return the latest version, if any. Cheap enough to call before every micro-batch."""
        return self._versions.last_number()
