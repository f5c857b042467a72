-- In hex, the varint for the number of bytes that the hex text `content` stands for.
array_to_string(
    [printf('%02x', least(len(content) // 2 >> bits, (len(content) // 2 >> bits) % 128 + 128))
     FOR bits IN [0, 7, 14, 21, 28] IF bits = 0 OR len(content) // 2 >> bits > 0], '')
