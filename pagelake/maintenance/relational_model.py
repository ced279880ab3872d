"""Normalize the append-only catalog into program, course, professor and link tables.

Entities have stable surrogate IDs and are never deleted, so other systems can reference them. Link
tables hold only IDs and are overwritten on each load. All six tables are validated, then published
atomically.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.analytics.prerequisites import resolve_prerequisite_refs
from pagelake.analytics.professors import (
    extract_professor_mentions,
    deduplicate_professors,
)
from pagelake.operators.joins import salted_join
from pagelake.operators.surrogate_ids import upsert_with_ids
from pagelake.plans.schemas import COURSES, STUDY_PROGRAMS
from pagelake.plans.stored import (
    COURSE_FIELDS,
    StoredCatalog,
    get_current_courses,
    get_current_listings,
    get_current_programs,
)
from pagelake.sinks.releases import Release, ReleaseLog
from pagelake.sinks.tables import Table, TableColumn
from pagelake.sinks.warehouse import NEW_NAMESPACE, Target, Warehouse


class ModelIntegrityError(ValueError):
    """Raised when a load would violate ID or key uniqueness, or referential integrity."""


@dataclass(frozen=True)
class Entity:
    """An entity type. ``find`` returns each entity's natural ``key`` and latest ``fields``."""

    kind: str
    key: str
    fields: tuple[TableColumn, ...]
    find: Callable[[StoredCatalog], DataFrame]
    # Display name column for entity listings, or None if the key is already a name.
    name: str | None = None

    @property
    def id(self) -> str:
        """The name of the surrogate ID column."""
        return f"{self.kind}_id"

    @property
    def table(self) -> Table:
        """The entity table. Fields are nullable, as a curriculum may list an unstored entity."""
        id_column = TableColumn(
            self.id, "bigint", "Never changes, and is never used again"
        )
        fields = (
            replace(field, required=False)
            for field in self.fields
            if field.name != self.key
        )
        return Table(
            self.kind,
            (id_column, TableColumn(self.key, comment="Natural key"), *fields),
        )


@dataclass(frozen=True)
class Relationship:
    """A link from ``source`` to ``target``. ``find`` returns the distinct natural key pairs."""

    source: Entity
    target: Entity
    # The target's role relative to the source, such as "prerequisite".
    role: str
    find: Callable[[StoredCatalog], DataFrame]

    @property
    def ends(self) -> dict[str, Entity]:
        """The two foreign key columns, mapped to the entities they reference."""
        return {self.source.id: self.source, f"{self.role}_id": self.target}

    @property
    def table(self) -> Table:
        """The link table holding the two foreign keys."""
        columns = (
            TableColumn(name, "bigint", f"A {entity.kind}")
            for name, entity in self.ends.items()
        )
        return Table(f"{self.source.kind}_{self.role}", tuple(columns))


def _extract_programs(stored: StoredCatalog) -> DataFrame:
    listed_urls = stored.curricula.select("study_program_url").distinct()
    return get_current_programs(stored.programs).join(
        listed_urls, "study_program_url", "full"
    )


def _extract_courses(stored: StoredCatalog) -> DataFrame:
    listed_urls = stored.curricula.select("course_url").distinct()
    return get_current_courses(stored.courses, *COURSE_FIELDS).join(
        listed_urls, "course_url", "full"
    )


PROGRAM = Entity(
    "program",
    "study_program_url",
    STUDY_PROGRAMS.columns,
    _extract_programs,
    "study_program_name",
)
COURSE = Entity(
    "course", "course_url", COURSES.columns, _extract_courses, "course_name_mk"
)
PROFESSOR = Entity(
    "professor",
    "person",
    (
        TableColumn("name", comment="Without titles"),
        TableColumn("titles", "array<string>"),
    ),
    lambda stored: deduplicate_professors(stored.courses).drop("courses"),
)
ENTITIES = (PROGRAM, COURSE, PROFESSOR)


def _extract_teaching_assignments(stored: StoredCatalog) -> DataFrame:
    return (
        extract_professor_mentions(stored.courses)
        .select("person", "course_url")
        .distinct()
    )


def _extract_prerequisites(stored: StoredCatalog) -> DataFrame:
    resolved_refs = resolve_prerequisite_refs(stored.courses).filter("resolved")
    return resolved_refs.select("course_url", "prerequisite_url")


RELATIONSHIPS = (
    Relationship(
        PROGRAM, COURSE, "course", lambda stored: get_current_listings(stored.curricula)
    ),
    Relationship(PROFESSOR, COURSE, "course", _extract_teaching_assignments),
    Relationship(COURSE, COURSE, "prerequisite", _extract_prerequisites),
)


def get_model_releases(warehouse: Warehouse) -> ReleaseLog:
    """Return the release log of the namespace's model, with one release per load."""
    return ReleaseLog(
        warehouse, "model", [spec.table for spec in (*ENTITIES, *RELATIONSHIPS)]
    )


def load_model(stored: StoredCatalog, warehouse: Warehouse) -> Release:
    """Upsert the catalog's entities into the model and overwrite all link tables.

    The load is atomic and idempotent: a failure changes nothing, and a rerun changes no IDs and
    adds no rows.
    """
    with get_model_releases(warehouse).publishing() as (current, release):
        release.write_all(
            {e.table: partial(_upsert_entity, e, stored, current) for e in ENTITIES}
        )
        release.write_all(
            {
                link.table: partial(_resolve_foreign_keys, link, stored, release)
                for link in RELATIONSHIPS
            }
        )
        if violations := count_integrity_violations(release).collect():
            raise ModelIntegrityError(
                "; ".join(f"{rule}: {count} values" for rule, count in violations)
            )
    return release


def count_integrity_violations(release: Release) -> DataFrame:
    """Return each violated integrity ``rule`` with the ``count`` of offending values.

    IDs and foreign keys are counted in one aggregation, so a hot course key is reduced map-side.
    """

    def select_key_values(
        table: Table, column: str, entity: Entity, entity_column: str
    ) -> DataFrame:
        return release.read(table).select(
            F.lit(f"{entity.kind}.{entity_column}").alias("column"),
            F.col(column).cast("string").alias("value"),
            F.lit(table == entity.table).alias("defines"),
        )

    unique_keys = [
        select_key_values(e.table, column, e, column)
        for e in ENTITIES
        for column in (e.id, e.key)
    ]
    foreign_keys = [
        select_key_values(link.table, name, e, e.id)
        for link in RELATIONSHIPS
        for name, e in link.ends.items()
    ]
    violation = F.when(F.col("rows") > 1, "repeats").otherwise("is linked but missing")
    return (
        reduce(DataFrame.union, unique_keys + foreign_keys)
        .groupBy("column", "value")
        .agg(F.count_if("defines").alias("rows"))
        .filter(F.col("rows") != 1)
        .groupBy(F.concat_ws(" ", "column", violation).alias("rule"))
        .count()
    )


def list_entities(release: Release, previous_release: Release) -> DataFrame:
    """List every entity with its ID, its ID in ``previous_release`` and its linked URLs."""

    def list_source_entities(link: Relationship) -> DataFrame:
        entity, (source_id, target_id) = link.source, link.ends
        targets = _read_id_mapping(link.target, release).toDF("url", target_id)
        linked_urls = (
            salted_join(release.read(link.table), targets, target_id)
            .groupBy(source_id)
            .agg(F.sort_array(F.collect_set("url")).alias("linked_urls"))
        )
        return (
            release.read(entity.table)
            .join(
                _read_id_mapping(entity, previous_release).toDF(
                    entity.key, "earlier_id"
                ),
                entity.key,
                "left",
            )
            .join(linked_urls, source_id, "left")
            .select(
                F.lit(entity.kind).alias("kind"),
                F.col(entity.key).alias("natural_key"),
                F.col(source_id).alias("entity_id"),
                "earlier_id",
                F.isnull("earlier_id").alias("is_new"),
                (F.col(entity.name) if entity.name else F.lit(None))
                .cast("string")
                .alias("name"),
                F.coalesce("linked_urls", F.array()).alias("linked_urls"),
            )
        )

    return reduce(DataFrame.union, map(list_source_entities, RELATIONSHIPS))


def normalize_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    target: Target = NEW_NAMESPACE,
    before_run: int | None = None,
) -> DataFrame:
    """Load the catalog into a relational model with stable IDs, and list its entities.

    ``before_run`` excludes that run and later ones, for example to skip a run still in progress.
    ``is_new`` marks the entities inserted by this load.
    """
    stored = StoredCatalog.from_folder(spark, data_dir)
    warehouse = target.open(spark)
    release = load_model(
        stored if before_run is None else stored.before(before_run), warehouse
    )
    return list_entities(release, get_model_releases(warehouse).get(release.number - 1))


def _read_id_mapping(entity: Entity, release: Release) -> DataFrame:
    return release.read(entity.table).select(entity.key, entity.id)


def _upsert_entity(
    entity: Entity, stored: StoredCatalog, current: Release
) -> DataFrame:
    return upsert_with_ids(
        current.read(entity.table), entity.find(stored), entity.key, entity.id
    )


def _resolve_foreign_keys(
    link: Relationship, stored: StoredCatalog, release: Release
) -> DataFrame:
    """Look up the surrogate IDs for a relationship's natural keys.

    Each join shuffles both sides, so AQE can split a partition skewed by a hot course. An
    unmatched key yields a null ID, which the link table rejects.
    """
    pairs = link.find(stored).toDF(*(f"{name}_key" for name in link.ends))
    for name, entity in link.ends.items():
        pairs = pairs.join(
            _read_id_mapping(entity, release).toDF(f"{name}_key", name),
            f"{name}_key",
            "left",
        )
    return pairs
