"""DataFrame -> DataFrame transforms over equity bars, ticks, minute bars and messages."""
