from voltloom.cli import main

main()
