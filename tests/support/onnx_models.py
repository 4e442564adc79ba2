"""Two minimal ONNX models (two operators each), encoded directly as protobuf so the tests need no exporter."""

FLOAT, INT64 = 1, 7


def _encode_field(field_number, value):
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    value = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _model(element_type, inputs, nodes):
    def encode_value_info(name):
        return _encode_field(1, name) + _encode_field(
            2, _encode_field(1, _encode_field(1, element_type))
        )

    graph = (
        _encode_field(2, "test")
        + _encode_field(12, encode_value_info("embedding"))
        + b"".join(_encode_field(11, encode_value_info(name)) for name in inputs)
    )
    for op_type, node_inputs, output, *axes in nodes:
        attributes = b"".join(
            _encode_field(
                5,
                _encode_field(1, "axes")
                + _encode_field(8, axis)
                + _encode_field(20, 7),
            )
            for axis in axes
        )
        io_fields = b"".join(
            _encode_field(1, name) for name in node_inputs
        ) + _encode_field(2, output)
        graph += _encode_field(1, io_fields + _encode_field(4, op_type) + attributes)
    return (
        _encode_field(1, 7)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 11))
    )


# Embeds an image as the mean of each of its three channels.
CHANNEL_MEANS_MODEL = _model(
    FLOAT,
    ["pixels"],
    [("GlobalAveragePool", ["pixels"], "x"), ("Flatten", ["x"], "embedding")],
)
# Embeds a text as a single value: the sum of its token ids after applying the attention mask.
SUM_OF_IDS_MODEL = _model(
    INT64,
    ["input_ids", "attention_mask"],
    [
        ("Mul", ["input_ids", "attention_mask"], "x"),
        ("ReduceSum", ["x"], "embedding", 1),
    ],
)
