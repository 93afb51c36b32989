"""Dataset specification, which holds all dataset-specific configuration for the refresh jobs."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import LongType, StringType, StructField, StructType


@dataclass(frozen=True)
class DatasetSpec:
    """Silver schema and gold aggregation settings for one dataset.

    Attributes:
        name: The dataset's folder name in each layer.
        schema: The silver schema, in column order.
        partition_column: The column that silver is partitioned by.
        group_keys: The columns that gold is grouped by.
        counted: The column whose non-null values are counted in gold.
        measure: The name of the count column in gold.
        fills: Fill values for nulls, keyed by column.
        cast_problem: The reason reported for a record with a value that fails to cast.
    """

    name: str
    schema: StructType
    partition_column: str
    group_keys: tuple[str, ...]
    counted: str
    measure: str
    fills: Mapping[str, Any] = field(default_factory=dict)
    cast_problem: str = "bad_value"

    def __post_init__(self) -> None:
        referenced_fields = {
            self.partition_column,
            self.counted,
            *self.group_keys,
            *self.fills,
        }
        if unknown_fields := referenced_fields - set(self.schema.names):
            raise ValueError(
                f"dataset {self.name} does not declare {sorted(unknown_fields)}"
            )

    @classmethod
    def from_json(cls, text: str) -> "DatasetSpec":
        """Parse a spec from a JSON object keyed by attribute name, with `schema` as a DDL string."""
        config = json.loads(text)
        schema = StructType.fromDDL(config.pop("schema"))
        group_keys = tuple(config.pop("group_keys"))
        return cls(schema=schema, group_keys=group_keys, **config)

    @property
    def fields(self) -> list[str]:
        return list(self.schema.names)

    @property
    def typed_fields(self) -> list[str]:
        """Names of the non-string fields, whose casts can fail."""
        return [
            item.name
            for item in self.schema
            if not isinstance(item.dataType, StringType)
        ]

    @property
    def gold_schema(self) -> StructType:
        key_fields = [self.schema[key] for key in self.group_keys]
        return StructType([*key_fields, StructField(self.measure, LongType())])
