' *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *'
