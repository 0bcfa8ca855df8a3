from playshelf.cli import main

main()
