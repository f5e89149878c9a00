from yearbook.cli import main

main()
