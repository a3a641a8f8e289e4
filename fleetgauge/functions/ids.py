"""Column expressions for application, attempt and container IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import to_column

# container_<cluster start time>_<application number>_<attempt number>_<container number>
_CONTAINER_ID_PATTERN = r"\Acontainer(?:_[0-9]{1,18}){4}\z"
_APPLICATION_FORMAT = "application_%d_%04d"
_ATTEMPT_FORMAT = "appattempt_%d_%04d_%06d"
_CONTAINER_FORMAT = "container_%d_%04d_%02d_%06d"


def parse_container_id(container_id: Column | str) -> dict[str, Column]:
    """Parse a container ID into a ``valid`` flag and, if valid, its zero-padded IDs and container number."""
    container_id = to_column(container_id)
    is_valid = container_id.rlike(_CONTAINER_ID_PATTERN)
    id_parts = [
        F.split_part(container_id, F.lit("_"), F.lit(position)).try_cast("bigint")
        for position in (2, 3, 4, 5)
    ]
    derived_cols = {
        "application_id": F.format_string(_APPLICATION_FORMAT, *id_parts[:2]),
        "attempt_id": F.format_string(_ATTEMPT_FORMAT, *id_parts[:3]),
        "canonical_id": F.format_string(_CONTAINER_FORMAT, *id_parts),
        "container_no": id_parts[3],
    }
    return {
        "valid": is_valid,
        **{name: F.when(is_valid, value) for name, value in derived_cols.items()},
    }


def is_application_master(container_id: Column | str) -> Column:
    """Check whether this is container 1 of an attempt, which runs the application master."""
    return to_column(container_id).rlike(r"_0*1\z")
