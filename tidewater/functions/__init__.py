"""Column expressions shared by every job."""

from tidewater.functions.json import (elements_of, is_json_number, is_json_scalar, json_text,
                                      parse_object, scalar_text, scalar_text_as_written,
                                      top_level_keys, variant_struct)
from tidewater.functions.keys import (SURROGATE_NULL_TOKEN, hash_identifier, key_timestamp_text,
                                      md5_concat, surrogate_key)
from tidewater.functions.parsing import (batch_time, decode_file_path, last_segment, lenient_amount,
                                         lenient_int, parent_folder, short_us_date, strict_cast)

__all__ = [
    "SURROGATE_NULL_TOKEN", "batch_time", "decode_file_path", "elements_of", "hash_identifier",
    "is_json_number", "is_json_scalar", "json_text", "key_timestamp_text", "last_segment",
    "lenient_amount", "lenient_int", "md5_concat", "parent_folder", "parse_object",
    "scalar_text", "scalar_text_as_written", "short_us_date", "strict_cast", "surrogate_key",
    "top_level_keys", "variant_struct",
]
