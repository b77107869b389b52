"""Column expressions for the nested ``entity`` array in result rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    create_map,
    lit,
    map_filter,
    map_from_arrays,
    sort_array,
    transform,
    try_element_at,
)

from textpulse import schemas
from textpulse.functions import arrays

# Maps each link field of an entity struct to its source metadata key.
LINK_KEYS = {"wikipedia": "wikipedia_url", "mid": "mid"}
MEASURES = ("salience", "magnitude", "score")


def empty_entities() -> Column:
    """Return an empty entity array."""
    return array().cast(schemas.ENTITIES)


def extract_entity_links(metadata: Column) -> dict[str, Column]:
    """Extract the link fields from a metadata map, using null for missing keys."""
    return {
        field: try_element_at(metadata, lit(key)) for field, key in LINK_KEYS.items()
    }


def from_model_response(entities: Column) -> Column:
    """Convert an external model's entities to the result schema, preserving their order."""

    def to_entity_struct(entity: Column) -> Column:
        return arrays.struct(
            name=entity["name"],
            salience=entity["salience"],
            magnitude=entity["sentiment"]["magnitude"],
            score=entity["sentiment"]["score"],
            **extract_entity_links(entity["metadata"]),
        )

    return coalesce(
        transform(entities, to_entity_struct).cast(schemas.ENTITIES), empty_entities()
    )


def distinct_values(entities: Column, field: str) -> Column:
    """Return the distinct non-null values of ``field`` in an entity array."""
    return array_except(entities[field], array(lit(None).cast("string")))


def entries(entities: Column, *fields: str) -> Column:
    """Deduplicate entities by name, keeping the last occurrence and dropping null names.

    Returns structs of ``name``, ``position`` and ``fields``, sorted by name.
    """
    projected = arrays_zip(
        *[entities[field].alias(field) for field in ("name", *fields)]
    )
    indexed = transform(
        projected,
        lambda element, i: arrays.struct(
            name=element["name"], position=i, **{f: element[f] for f in fields}
        ),
    )
    return arrays.last_per_run(sort_array(indexed), "name")


def entity_measures(entities: Column) -> Column:
    """Map each entity name in the output of ``entries`` to its salience, magnitude and score."""
    return map_from_arrays(
        entities["name"],
        arrays_zip(*[entities[field].alias(field) for field in MEASURES]),
    )


def entity_metadata(entities: Column) -> Column:
    """Map each entity name in the output of ``entries`` to its non-null links."""

    def build_link_map(entry: Column) -> Column:
        links = create_map(
            *[
                part
                for field, key in LINK_KEYS.items()
                for part in (lit(key), entry[field])
            ]
        )
        return map_filter(links, lambda _, link: link.isNotNull())

    return map_from_arrays(entities["name"], transform(entities, build_link_map))


def report(score: Column, magnitude: Column, entities: Column) -> Column:
    """Build a report struct with entity details keyed by name, keeping the last occurrence of each name."""

    def build_report(deduplicated: Column) -> Column:
        details = {
            "entity_metadata": entity_metadata(deduplicated),
            "entity_measures": entity_measures(deduplicated),
        }
        return arrays.struct(score=score, magnitude=magnitude, **details)

    return arrays.let(
        entries(coalesce(entities, empty_entities()), *MEASURES, *LINK_KEYS),
        build_report,
    )
