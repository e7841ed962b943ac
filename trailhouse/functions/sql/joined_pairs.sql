-- The non-null entries of a list of keys and JSON values, as key=value|key=value in order of key.
coalesce(array_to_string(
    list_transform(list_sort($1), lambda pair: pair.key || '=' || (pair.value ->> '$')), '|'), '')
