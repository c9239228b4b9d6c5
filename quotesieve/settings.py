"""User-configurable job settings and their TOML parser."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from datetime import timedelta
from decimal import Decimal
from typing import Any, TypeVar

from quotesieve.markets import EXCHANGES, INDEX_URL, RETENTION_WEEKS, Exchange
from quotesieve.operators.fundamentals import NO_MATCH_TEXT
from quotesieve.operators.screens import ALL_SCREENS
from quotesieve.operators.watchlist import DAILY_RULES, PRESETS, WatchlistRules
from quotesieve.sources.tables import Tables
from quotesieve.sources.web import ResponseSource, Downloader, RecordedResponses
from quotesieve.streaming.downloads import ALLOWED_LATENESS, RETRY_DEADLINE, SESSION_GAP
from quotesieve.streaming.silence import INACTIVITY_DAYS

T = TypeVar("T")


@dataclass(frozen=True)
class StreamSettings:
    """Timeouts and allowed lateness for the monitoring streams. In TOML, download durations are in minutes."""

    silence_days: int = INACTIVITY_DAYS
    quote_lateness_days: int = 0
    spell_gap: timedelta = SESSION_GAP
    retry_deadline: timedelta = RETRY_DEADLINE
    download_lateness: timedelta = ALLOWED_LATENESS


@dataclass(frozen=True)
class Settings:
    """Job settings and their defaults."""

    exchanges: tuple[Exchange, ...] = EXCHANGES
    retention_weeks: int = RETENTION_WEEKS
    watchlist: WatchlistRules = DAILY_RULES
    index_url: str = INDEX_URL
    no_match_text: str = NO_MATCH_TEXT
    downloads: Downloader = Downloader()
    recorded_answers: bool = False
    streams: StreamSettings = StreamSettings()

    def answer_source(self, tables: Tables, name: str) -> ResponseSource:
        """Return the live downloader or, if ``recorded_answers`` is set, the responses recorded in table ``name``."""
        return (
            RecordedResponses(tables[name], self.downloads.timeout)
            if self.recorded_answers
            else self.downloads
        )


DEFAULT_SETTINGS = Settings()


def parse_settings(text: str) -> Settings:
    """Apply the overrides in a TOML document to the default settings. Unknown names raise ``ValueError``."""
    overrides = tomllib.loads(text, parse_float=Decimal)
    watchlist = overrides.pop("watchlist", {})
    preset = _get_by_name(PRESETS, watchlist.pop("preset", "daily"))

    screens = _apply_overrides_by_name(
        (*ALL_SCREENS, *preset.screens), overrides.pop("screens", {})
    )
    screen_names = watchlist.pop("screens", [screen.name for screen in preset.screens])
    watchlist["screens"] = [_get_by_name(screens, name) for name in screen_names]
    downloads = {
        key: float(v) if isinstance(v, Decimal) else v
        for key, v in overrides.pop("downloads", {}).items()
    }
    durations = overrides.pop("streams", {})
    streams = {
        key: v if key.endswith("_days") else timedelta(minutes=float(v))
        for key, v in durations.items()
    }

    overrides["exchanges"] = list(
        _apply_overrides_by_name(EXCHANGES, overrides.get("exchanges", {})).values()
    )
    overrides["watchlist"] = _apply_overrides(preset, watchlist)
    overrides["downloads"] = _apply_overrides(Downloader(), downloads)
    overrides["streams"] = _apply_overrides(StreamSettings(), streams)
    return _apply_overrides(DEFAULT_SETTINGS, overrides)


def _get_by_name(choices: Mapping[str, T], name: str) -> T:
    if name not in choices:
        raise ValueError(
            f"unknown name {name!r} in the settings; expected one of {', '.join(choices)}"
        )
    return choices[name]


def _apply_overrides(defaults: T, overrides: Mapping[str, Any]) -> T:
    by_name = {field.name: field for field in fields(defaults)}
    values = {
        _get_by_name(by_name, key).name: tuple(v) if isinstance(v, list) else v
        for key, v in overrides.items()
    }
    return replace(defaults, **values)


def _apply_overrides_by_name(
    defaults: tuple[T, ...], overrides: Mapping[str, Mapping[str, Any]]
) -> dict[str, T]:
    by_name = {item.name: item for item in defaults}
    return by_name | {
        name: _apply_overrides(_get_by_name(by_name, name), values)
        for name, values in overrides.items()
    }
