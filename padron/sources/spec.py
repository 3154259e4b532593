"""Source specifications: all the metadata needed for extraction, staging and deduplication."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from padron.functions import values
from padron.functions.text import clean, is_not_blank


@dataclass(frozen=True)
class FieldType:
    """Parsing rules for a column's raw values.

    If `checked` is set, non-blank values that parse to null are reported as parse failures.
    """

    read: Callable[[Column], Column]
    checked: bool = False
    stored_as: str = "string"


TEXT = FieldType(clean)
VERBATIM = FieldType(lambda raw: F.when(is_not_blank(raw), raw))
PHONE = FieldType(values.read_phone)
ADDRESS = FieldType(values.read_address, checked=True)
TIME = FieldType(values.read_time, checked=True)
DATE = FieldType(values.read_date, checked=True)
FLAG = FieldType(values.read_flag, checked=True)
COUNT = FieldType(values.read_count, checked=True)
AMOUNT = FieldType(values.read_amount, checked=True)
IDENTIFIER = FieldType(lambda raw: clean(raw).try_cast("bigint"), checked=True)


def category(spellings: Mapping[str, str], default: str) -> FieldType:
    """Build a field type that maps lowercase spellings to canonical values."""
    return FieldType(lambda raw: values.parse_category(raw, spellings, default))


def pretyped_field_type(sql_type: str) -> FieldType:
    """Build a pass-through field type for columns that are already typed."""
    return FieldType(lambda value: value, stored_as=sql_type)


@dataclass(frozen=True)
class Field:
    """An export column: its file header, table column name and field type."""

    header: str
    name: str
    kind: FieldType = TEXT


@dataclass(frozen=True, eq=False)
class Source:
    """A source system that exports records about people.

    Attributes:
        name: The name of its table and landing subfolder.
        fields: Its export columns.
        main_time: The event timestamp column, exposed as `event_time`.
        record_key: The business key shared by all versions of a record. Without one, only exact
            duplicates are treated as the same record.
        file_name: The default export file name, used to identify it outside its landing subfolder.
        row_id: The column that uniquely identifies a row in the stored table.
        waiting_flag: Flags rows that identify a person but aren't activity; exposed as `waiting`.
        person_name: Builds the person's name from raw columns; exposed as `name_key`.
        aliases: Maps names shared across sources, such as `item_id`, to this source's columns.
    """

    name: str
    fields: tuple[Field, ...]
    main_time: str
    record_key: str | None = None
    file_name: str | None = None
    row_id: str = "row_id"
    waiting_flag: str | None = None
    person_name: Callable[[], Column] | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The names of the export columns, in order."""
        return [column.name for column in self.fields]
