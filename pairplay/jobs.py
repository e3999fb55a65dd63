"""Job registry, keyed by name: the job modules' public functions that take ``spark`` and ``source``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pairplay.plans.intake import exports, ingestion
from pairplay.plans.linkage import browsing, matching, profiles, scoring
from pairplay.plans.music import artists, modelling, plays, quality, recommendations
from pairplay.streaming import linkage as linkage_streams
from pairplay.streaming import music as music_streams

_MODULES = (
    ingestion,
    exports,
    browsing,
    profiles,
    scoring,
    matching,
    artists,
    plays,
    modelling,
    recommendations,
    quality,
    linkage_streams,
    music_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
