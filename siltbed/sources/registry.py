"""Schema registries that resolve message schema IDs to writer schemas."""

import json
import logging
from collections.abc import Callable, Mapping
from http import HTTPStatus
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame

from siltbed.metadata import collect_metadata
from siltbed.records.schema import AvroType, parse_schema

_LOG = logging.getLogger(__name__)


class SchemaRegistry(Protocol):
    def schemas_for(self, messages: DataFrame) -> dict[int, AvroType]:
        """Return schemas by ID, covering at least every known ``schema_id`` in the messages."""


class TableRegistry:
    """A schema registry backed by a table of ``schema_id`` and ``schema_text``.

    Only entries referenced by a batch are collected. Unparseable schemas are treated as unknown.
    """

    def __init__(self, schemas: DataFrame) -> None:
        self._schemas = schemas.select("schema_id", "schema_text")

    def schemas_for(self, messages: DataFrame) -> dict[int, AvroType]:
        referenced = self._schemas.join(
            messages.select("schema_id").distinct(), "schema_id"
        )
        parsed = {
            n: _parse_entry(n, text) for n, text in sorted(collect_metadata(referenced))
        }
        return {schema_id: schema for schema_id, schema in parsed.items() if schema}


class HttpRegistry:
    """A client for a registry serving ``GET /schemas/ids/<id>``. Runs only on the driver."""

    def __init__(
        self,
        url: str,
        headers: Mapping[str, str] | None = None,
        timeout_seconds: float = 30,
        open_url: Callable = urlopen,
    ) -> None:
        self._url = url.rstrip("/")
        self._headers = dict(headers or {})
        self._timeout_seconds = timeout_seconds
        self._open_url = open_url
        self._known: dict[int, AvroType] = {}

    def schemas_for(self, messages: DataFrame) -> dict[int, AvroType]:
        schema_ids = messages.select("schema_id").dropna().distinct()
        schemas = {}
        # Corrupt frames can produce arbitrarily many IDs, so iterate instead of collecting them.
        for (schema_id,) in schema_ids.toLocalIterator():
            if schema := self._known.get(schema_id) or self._fetch(schema_id):
                schemas[schema_id] = self._known[schema_id] = schema
        return dict(sorted(schemas.items()))

    def _fetch(self, schema_id: int) -> AvroType | None:
        """Fetch a schema, or return None if it is not found or is not valid Avro.

        HTTP errors other than 404 are raised so that an outage does not quarantine valid messages.
        """
        request = Request(f"{self._url}/schemas/ids/{schema_id}", headers=self._headers)
        try:
            with self._open_url(request, timeout=self._timeout_seconds) as response:
                payload = json.load(response)
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                return None
            raise
        is_avro = payload.get("schemaType", "AVRO") == "AVRO"
        return _parse_entry(schema_id, payload["schema"]) if is_avro else None


def _parse_entry(schema_id: int, schema_text: str) -> AvroType | None:
    try:
        return parse_schema(schema_text)
    except (ValueError, LookupError, TypeError) as error:
        _LOG.warning(
            "schema %d cannot be read, so its messages cannot be: %r", schema_id, error
        )
        return None
