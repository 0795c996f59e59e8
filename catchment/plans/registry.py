"""Registry of the stage types available to configurations. Users can register custom types alongside the built-ins."""

from collections.abc import Callable, Mapping
from typing import Any

from catchment.errors import SettingError
from catchment.plans.config import Settings, StageContext
from catchment.plans.readers import READERS
from catchment.plans.senders import SENDERS
from catchment.plans.stages import PARSERS, TRANSFORMS

StageFactory = Callable[[Settings, StageContext], Any]


class StageFactories:
    """Factories for one kind of stage, keyed by type name."""

    def __init__(self, kind: str, builtin_factories: Mapping[str, StageFactory]):
        self.kind = kind
        self._factories = dict(builtin_factories)

    @property
    def names(self) -> list[str]:
        return list(self._factories)

    def register(self, name: str, factory: StageFactory) -> None:
        if name in self._factories:
            raise SettingError(f"the {self.kind} type {name!r} is already registered")
        self._factories[name] = factory

    def build(self, settings: Settings, context: StageContext) -> Any:
        if settings.type not in self._factories:
            raise SettingError(f"unknown {self.kind} type {settings.type!r}")
        return self._factories[settings.type](settings, context)


class Registry:
    """Stage factories, preloaded with the built-in types. Each factory takes a stage's settings and context.

    Reader factories return a `PullSource` or a `Feed`, sender factories return a `Sink`, and parser and
    transform factories return a function from DataFrame to DataFrame.
    """

    def __init__(self):
        self.readers = StageFactories("reader", READERS)
        self.parsers = StageFactories("parser", PARSERS)
        self.transforms = StageFactories("transform", TRANSFORMS)
        self.senders = StageFactories("sender", SENDERS)
