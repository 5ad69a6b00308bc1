"""Column builders for feed cells: blank tests, conversions, text, dates and ids."""

from .blank import all_blank, blank_to_null, is_blank, strip_space
from .document import full_name, to_document
from .ids import document_id, id_prefix
from .numbers import strict_bool, strict_long, to_bool, to_float, to_int, to_localized_number
from .text import (clean_string, extract_path, join_list, pick_item, rejoin_items, split_list, split_literal,
                   split_to_structs, zip_lists, zip_nested_lists)

__all__ = [
    "all_blank", "blank_to_null", "is_blank", "strip_space",
    
    "full_name", "to_document", "document_id", "id_prefix",
    "strict_bool", "strict_long", "to_bool", "to_float", "to_int", "to_localized_number",
    "clean_string", "join_list", "pick_item", "rejoin_items", "split_list", "split_literal",
    "split_to_structs", "zip_lists", "zip_nested_lists", "extract_path",
]
