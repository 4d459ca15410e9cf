-- The characters with Unicode's White_Space property, as one text.
array_to_string(
    [chr(code::INT) FOR code IN range(9, 14) || [32, 133, 160, 5760] || range(8192, 8203)
        || [8232, 8233, 8239, 8287, 12288]], '')
