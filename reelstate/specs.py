"""Entity specifications: one declarative description per kind of catalogue record.

Every operator that depends on the shape of a record (payload schema, id field,
tracked text, credit lists, table and graph projections) reads it from an
``EntitySpec``.  Movies, TV series and people are presets; other keyed record
types can be added by writing another spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Key of an entity across all types: type text plus the resolved 64-bit id.
ENTITY_KEY = ("data_type", "id_of_data_type")

# Key of one delivered message.
MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")

# Cast entry fields, in the order they are fingerprinted and stored.
CAST_FIELDS = ("person_id", "cast_id", "character", "credit_id", "known_for_department")
# Crew entry fields, in the order they are fingerprinted and stored.
CREW_FIELDS = ("person_id", "department", "job", "known_for_department")

CAST_ENTRY = (
    "struct<cast_id:bigint,character:string,credit_id:string,"
    "known_for_department:string,person_id:bigint>"
)
CREW_ENTRY = "struct<department:string,job:string,known_for_department:string,person_id:bigint>"
CREDITS_DDL = f"casts_info array<{CAST_ENTRY}>, crews_info array<{CREW_ENTRY}>"

GENRES = "array<struct<id:bigint,name:string>>"
COUNTRIES = "array<struct<iso_3166_1:string,name:string>>"
COLLECTION = "struct<id:bigint,name:string>"

# Declared payloads.  belongs_to_collection arrives as one object or as a list,
# so it is read as raw JSON text and shaped separately.
MOVIE_DETAIL = (
    "struct<id:bigint,original_title:string,overview:string,popularity:double,"
    "release_date:string,tagline:string,vote_average:double,vote_count:bigint,"
    f"genres:{GENRES},belongs_to_collection:string,production_countries:{COUNTRIES}>"
)
TV_SERIES_DETAIL = (
    "struct<id:bigint,overview:string,popularity:double,first_air_date:string,"
    "tagline:string,vote_average:double,vote_count:bigint,status:string,"
    f"genres:{GENRES},production_countries:{COUNTRIES},number_of_seasons:bigint>"
)
PERSON_DETAIL = (
    "struct<id:bigint,name:string,gender:int,also_known_as:array<string>,biography:string,"
    "birthday:string,deathday:string,place_of_birth:string,known_for_department:string,"
    "popularity:double>"
)


@dataclass(frozen=True)
class EntitySpec:
    """How one ``data_type`` is parsed, tracked and projected."""

    data_type: str
    id_field: str
    detail_field: str
    detail_schema: str
    node_label: str
    # Detail fields whose text is embedded and fingerprinted, in document order.
    content_fields: tuple[str, ...] = ()
    # Whether casts_info / crews_info are fingerprinted and diffed.
    tracks_credits: bool = False
    # Detail field shown as the node's name, if any.
    name_field: str | None = None
    topic: str = ""
    table_name: str = ""
    cast_table: str | None = None
    crew_table: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def is_title(self) -> bool:
        return self.tracks_credits

    @property
    def payload_ddl(self) -> str:
        ddl = f"{self.id_field} bigint, {self.detail_field} {self.detail_schema}"
        if self.tracks_credits:
            ddl += ", " + CREDITS_DDL
        return ddl


MOVIE = EntitySpec(
    data_type="movie",
    id_field="movie_id",
    detail_field="movie_detail",
    detail_schema=MOVIE_DETAIL,
    node_label="Movie",
    content_fields=("overview", "tagline"),
    tracks_credits=True,
    name_field="original_title",
    topic="catalog.movie",
    table_name="movie",
    cast_table="movie_cast",
    crew_table="movie_crew",
)

TV_SERIES = EntitySpec(
    data_type="tv_series",
    id_field="tv_series_id",
    detail_field="tv_series_detail",
    detail_schema=TV_SERIES_DETAIL,
    node_label="TV_Series",
    content_fields=("overview", "tagline"),
    tracks_credits=True,
    name_field=None,
    topic="catalog.tv_series",
    table_name="tv_series",
    cast_table="tv_series_cast",
    crew_table="tv_series_crew",
)

PERSON = EntitySpec(
    data_type="person",
    id_field="person_id",
    detail_field="person_detail",
    detail_schema=PERSON_DETAIL,
    node_label="Person",
    name_field="name",
    topic="catalog.person",
    table_name="person",
)

PRESETS: dict[str, EntitySpec] = {s.data_type: s for s in (MOVIE, TV_SERIES, PERSON)}
TITLE_SPECS: tuple[EntitySpec, ...] = (MOVIE, TV_SERIES)
TITLE_TYPES: tuple[str, ...] = tuple(s.data_type for s in TITLE_SPECS)

# Entity id fields of an event, in the order the first non-NULL one is taken.
ID_FIELDS = ("person_id", "movie_id", "tv_series_id")

# Envelope labels and the event-time window each one is drawn from.
LABEL_WINDOWS = {
    "old": ("2025-01-01T00:00:00Z", "2025-12-31T23:59:59Z"),
    "new": ("2026-01-01T00:00:00Z", "2026-02-20T23:59:59Z"),
    "change": ("2026-01-01T00:00:00Z", "2026-02-20T23:59:59Z"),
}
