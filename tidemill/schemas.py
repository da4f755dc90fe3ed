"""Record schemas for the input feeds: JSON field names, data types and column names."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Field:
    """Maps the JSON field ``name`` to the table column ``column``."""

    name: str
    column: str
    type: DataType


class RecordType:
    """An ordered list of fields that defines both a JSON schema and a table schema."""

    def __init__(self, *fields: Field) -> None:
        self.fields = fields

    def __repr__(self) -> str:
        return self.json_schema.simpleString()

    @classmethod
    def of(cls, schema: StructType | RecordType) -> RecordType:
        """Coerce ``schema`` to a ``RecordType``. Spark field names become JSON and column names."""
        if isinstance(schema, RecordType):
            return schema
        return cls(*(Field(field.name, field.name, field.dataType) for field in schema))

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def json_schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def table_schema(self) -> StructType:
        return StructType(
            [StructField(field.column, field.type) for field in self.fields]
        )

    def only(self, columns: Iterable[str]) -> RecordType:
        """Return the schema pruned to ``columns`` so that a parser can skip the other fields."""
        fields_by_column = {field.column: field for field in self.fields}
        return RecordType(*(fields_by_column[column] for column in columns))

    def typed_like(self, table_schema: StructType) -> RecordType:
        """Return a copy that uses the data types of the matching columns in ``table_schema``."""
        return RecordType(
            *(
                replace(field, type=table_schema[field.column].dataType)
                for field in self.fields
            )
        )


PURCHASE = RecordType(
    Field("id", "purchase_id", StringType()),
    Field("time", "purchased_at", TimestampType()),
    Field("item", "item", StringType()),
    Field("quantity", "quantity", IntegerType()),
)

CAR = RecordType(
    Field("Name", "car_name", StringType()),
    Field("Miles_per_Gallon", "miles_per_gallon", DoubleType()),
    Field("Cylinders", "cylinders", LongType()),
    Field("Displacement", "displacement", DoubleType()),
    Field("Horsepower", "horsepower", LongType()),
    Field("Weight_in_lbs", "weight_in_lbs", LongType()),
    Field("Acceleration", "acceleration", DoubleType()),
    Field("Year", "model_year", StringType()),
    Field("Origin", "origin", StringType()),
)

# The subset of car fields included in a JSON message.
CAR_MESSAGE = CAR.only(["car_name", "cylinders", "horsepower"])

BAND = RecordType(
    Field("id", "band_id", LongType()),
    Field("name", "band_name", StringType()),
    Field("hometown", "hometown", StringType()),
    Field("year", "formed_year", LongType()),
)

PLAYER = RecordType(
    Field("id", "player_id", LongType()),
    Field("name", "player_name", StringType()),
    Field("guitars", "guitars", ArrayType(LongType())),
    Field("band", "band_id", LongType()),
)
