from reelyard.cli import discover_commands, main
from reelyard.llm import queries

main(functions=discover_commands([queries]))
