from claimloom.cli import main

main()
