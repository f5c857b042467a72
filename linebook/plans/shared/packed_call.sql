-- In hex, one call as it stands in a packed day.
['0a' || ($length_prefix) || content FOR content IN [
    array_to_string(list_transform(
        [lower(hex(dnum)), lower(hex(date)), lower(hex(length)), lower(hex(type))],
        lambda content, field: ['0a', '12', '1a', '22'][field] || ($length_prefix) || content), '')
]][1]
