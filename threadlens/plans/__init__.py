"""Jobs: the layer layout and one function per report or pipeline step."""
