from reelyard.cli import main

main()
