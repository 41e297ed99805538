"""Prompt profiles and request columns for the text model.

A profile fixes the system message, the user-message template, the token
limit and the temperature of one kind of request.  Templates have named
slots (``{route}``, ``{city}``, ``{town}``, ``{country}``, ``{text}``) that are
filled from columns with ``concat``, so a null slot gives a null request,
which callers drop before any model call.  A request is identified by
``request_key``, the MD5 of its canonical JSON (model, messages, limit and
temperature), so equal requests share a key and are sent once.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model used when the caller names none.
DEFAULT_MODEL = "chat-small-1"

_SLOT = re.compile(r"\{(\w+)\}")


@dataclass(frozen=True)
class Profile:
    """One kind of model request."""

    name: str
    user_template: str
    system: str | None
    max_tokens: int
    temperature: float

    def slots(self) -> list[str]:
        return _SLOT.findall(self.user_template)

    def user_message(self, values: Mapping[str, Column]) -> Column:
        """The user message with every slot replaced by its column (null if any slot is null)."""
        parts: list[Column] = []
        pos = 0
        for m in _SLOT.finditer(self.user_template):
            if m.start() > pos:
                parts.append(F.lit(self.user_template[pos : m.start()]))
            parts.append(values[m.group(1)].cast("string"))
            pos = m.end()
        if pos < len(self.user_template):
            parts.append(F.lit(self.user_template[pos:]))
        return F.concat(*parts)

    def messages(self, values: Mapping[str, Column]) -> Column:
        """``array<struct<role, content>>``: the system message (if any), then the user message."""
        user = F.struct(F.lit("user").alias("role"), self.user_message(values).alias("content"))
        if self.system is None:
            return F.array(user)
        system = F.struct(F.lit("system").alias("role"), F.lit(self.system).alias("content"))
        return F.array(system, user)


_STORYTELLER = "You are a storyteller who writes vivid, historically grounded stories about bicycle rides."
_HISTORIAN = "You are a local historian who explains places to cyclists in clear, accurate prose."
_GUIDE = "You are a friendly cycling guide who summarizes the places a rider passed."

PROFILES: dict[str, Profile] = {
    p.name: p
    for p in (
        Profile(
            "golden_age",
            "Write a story set in the seventeenth century about a round trip by horse or on foot that starts in "
            "the first place of this route and passes the others in order: {route}. Describe the trade, crafts "
            "and daily life a traveller of that time would have met.",
            _STORYTELLER,
            600,
            0.3,
        ),
        Profile(
            "modern",
            "Write a story about a cyclist riding this route today: {route}. Set what the rider sees, hears and "
            "smells against how each place looked in the past.",
            _STORYTELLER,
            600,
            0.3,
        ),
        Profile(
            "war_liberation",
            "Write a story that follows this route during the liberation of 1944 and 1945: {route}. Tell what "
            "happened in these places and how people lived through those months.",
            _STORYTELLER,
            600,
            0.3,
        ),
        Profile(
            "golden_age_checklist",
            "Write a seventeenth-century story along this route: {route}. Requirements: start in the first "
            "place, visit the others in order, name at least one real trade per place, end where you began.",
            _STORYTELLER,
            500,
            0.7,
        ),
        Profile(
            "modern_checklist",
            "Write a modern cycling story along this route: {route}. Cover landmarks, local culture, the terrain "
            "and close with a short reflection of the rider.",
            _STORYTELLER,
            500,
            0.7,
        ),
        Profile(
            "golden_age_plain",
            "Tell a short seventeenth-century tale of a journey through these places, in order: {route}.",
            None,
            500,
            0.2,
        ),
        Profile(
            "place_summary",
            "Summarize the history of {city} for a cyclist passing through: how it began, why it mattered, the "
            "wars it saw and people connected to it.",
            _HISTORIAN,
            500,
            0.7,
        ),
        Profile(
            "place_history",
            "Write two or three paragraphs on the history of {city} and the region around it.",
            _HISTORIAN,
            500,
            0.7,
        ),
        Profile(
            "place_description",
            "Give a few brief facts about the history and culture of {town} in {country}.",
            _HISTORIAN,
            500,
            0.7,
        ),
        Profile("guide", "As a guide, summarize the towns this ride went through: {text}", _GUIDE, 500, 0.7),
        Profile("raw", "{text}", None, 100, 0.7),
    )
}

# Story themes with a template of their own, and the template used for any other theme.
STORY_THEMES: tuple[str, ...] = ("golden_age", "modern", "war_liberation")
DEFAULT_THEME = "golden_age"


def request_key(model: Column, messages: Column, max_tokens: Column, temperature: Column) -> Column:
    """MD5 of the request's canonical JSON: equal requests, equal keys."""
    body = F.struct(
        model.alias("model"), messages.alias("messages"), max_tokens.alias("max_tokens"), temperature.alias("temperature")
    )
    return F.md5(F.to_json(body))


REQUEST_FIELDS = ("model", "messages", "max_tokens", "temperature", "n_messages", "request_key")


def request_parts(profile: Profile, values: Mapping[str, Column], model: str = DEFAULT_MODEL) -> dict[str, Column]:
    """Unaliased expressions of one request; all but ``model`` are null when a slot is null."""
    user = profile.user_message(values)
    messages = profile.messages(values)
    m, mt, t = F.lit(model), F.lit(profile.max_tokens), F.lit(float(profile.temperature))
    present = user.isNotNull()
    return {
        "model": m,
        "messages": F.when(present, messages),
        "max_tokens": F.when(present, mt),
        "temperature": F.when(present, t),
        "n_messages": F.when(present, F.lit(2 if profile.system else 1)),
        "request_key": F.when(present, request_key(m, messages, mt, t)),
    }


def request_columns(profile: Profile, values: Mapping[str, Column], model: str = DEFAULT_MODEL) -> list[Column]:
    """Columns model, messages, max_tokens, temperature, n_messages and request_key of one request."""
    parts = request_parts(profile, values, model)
    return [parts[f].alias(f) for f in REQUEST_FIELDS]


def templated_request_columns(
    template: Column, values: Mapping[str, Column], model: str = DEFAULT_MODEL, templates: tuple[str, ...] = STORY_THEMES
) -> list[Column]:
    """Request columns when each row names its profile in ``template`` (one of ``templates``)."""
    per = {name: request_parts(PROFILES[name], values, model) for name in templates}
    out: list[Column] = []
    for field in REQUEST_FIELDS:
        expr = None
        for name in templates:
            cond = template == F.lit(name)
            expr = F.when(cond, per[name][field]) if expr is None else expr.when(cond, per[name][field])
        out.append(expr.alias(field))
    return out
